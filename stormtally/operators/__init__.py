"""DataFrame -> DataFrame operators of the batch, serving and streaming paths."""
