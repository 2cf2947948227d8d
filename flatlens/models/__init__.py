"""Sale-price and rent models, trained with Spark MLlib."""
