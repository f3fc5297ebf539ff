"""flowlab: classify network connection records at scale with Spark."""
