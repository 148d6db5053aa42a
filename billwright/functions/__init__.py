"""Column expressions that use only Spark's built-in functions and run entirely in the JVM."""
