"""Load staged rows into the warehouse: dimension merges, fact appends, periods and the nightly run."""
