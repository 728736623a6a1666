"""Models trained on the logs. Feature engineering and fitting run in Spark; only coefficients are collected."""
