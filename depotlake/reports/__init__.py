"""Business reports over sales rows. Each takes the rows as a DataFrame, such as the catalog table."""
