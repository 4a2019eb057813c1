"""DataFrame operators: current records, dimension joins, slices, periods,
checks, keys and generators."""
