"""Column expressions using only built-in Spark functions. They work with ANSI mode on or off."""
