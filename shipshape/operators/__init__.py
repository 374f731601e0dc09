"""DataFrame operators (``DataFrame -> DataFrame``), parameterised by column names."""
