"""Pure DataFrame transformations; none of them reads or writes storage."""
