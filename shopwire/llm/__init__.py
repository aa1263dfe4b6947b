"""Training-data operators: mixing, de-duplication, filtering, sharding, formatting and packing."""
