"""Customer segmentation and personalized offers for a retail loyalty programme, built on Spark."""
