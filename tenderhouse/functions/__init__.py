"""Column expressions for text, numbers, dates and JSON. All but ``json_text`` run in the JVM."""
