"""Jobs composed from the operators: loads, rollup upkeep and exports."""
