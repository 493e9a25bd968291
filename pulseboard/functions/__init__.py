"""Column expressions shared by the operators.  All run inside the JVM except
``normal_form``, a vectorised pandas UDF applied only to distinct values."""
