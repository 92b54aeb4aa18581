"""Jobs composed from the operators: mart refreshes and runnable reports."""
