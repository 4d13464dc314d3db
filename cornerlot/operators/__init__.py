"""DataFrame transformations. They are independent of the file layout and write only checkpoints."""
