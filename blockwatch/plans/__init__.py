"""End-to-end refreshes: victims, homicide totals, map layers, court work lists and results."""
