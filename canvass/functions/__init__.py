"""Column expressions. Except for the UDFs in ``html``, all use built-in Spark functions and run in the JVM."""
