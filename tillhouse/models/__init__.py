"""Statistical models of sales and expenses, fitted with Spark aggregations."""
