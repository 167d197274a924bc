"""Reading and appending to the spending sheet."""
