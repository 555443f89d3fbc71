"""Writers for published files: GeoJSON by year and layer, ledger CSV, year totals, court cases."""
