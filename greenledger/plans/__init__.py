"""Jobs: each takes a Spark session and the input tables folder and returns a DataFrame."""
