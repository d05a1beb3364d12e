"""Jobs and reports, each a function of a Spark session and the folder of delivered tables."""
