"""Column builders: native Spark expressions that parse, tokenise and classify values."""
