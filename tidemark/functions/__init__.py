"""Built-in column expressions for text keys and dates typed as text."""
