"""Jobs that maintain and query slowly changing dimension (SCD) Type 2 history."""
