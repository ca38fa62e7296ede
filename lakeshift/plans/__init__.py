"""Dataset jobs composed from the operators: racing, change tracking, shop, small flows."""
