"""Column expressions for cleaning and casting spreadsheet cells. All of them run in the JVM."""
