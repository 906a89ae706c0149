"""Column expressions. All are independent of the session time zone and run entirely in the JVM."""
