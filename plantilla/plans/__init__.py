"""Jobs: each reads the tables under a location, runs operators and returns
(or writes) the result. Every job takes ``(spark, location, ...)``."""
