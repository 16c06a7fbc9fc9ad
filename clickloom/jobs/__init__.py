"""End-to-end jobs. Each takes DataFrames and an output folder, writes its results and returns the main one."""
