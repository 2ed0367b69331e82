"""The operators: DataFrame -> DataFrame functions over built-in expressions."""
