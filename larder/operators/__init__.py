"""DataFrame operators: ledgers, report flattening, consumption, replenishment, sales."""
