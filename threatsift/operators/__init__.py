"""DataFrame transformations. Those that add columns retain the inputs; Spark prunes unused ones."""
