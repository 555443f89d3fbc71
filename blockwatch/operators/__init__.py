"""DataFrame operators: spatial joins, street blocks, repair, courts, pages, ledger, gates, reports."""
