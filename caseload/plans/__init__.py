"""Jobs: each reads the tables of a data folder and produces one result or writes its tables."""
