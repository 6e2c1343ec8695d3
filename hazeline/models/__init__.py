"""Statistical models of cities, stations and sensors, trained and applied on Spark."""
