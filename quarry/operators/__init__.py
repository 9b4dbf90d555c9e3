"""``DataFrame -> DataFrame`` building blocks. Operators take column names as arguments and stay lazy."""
