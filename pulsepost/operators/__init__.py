"""DataFrame -> DataFrame operators. Each works on a batch table or a stream."""
