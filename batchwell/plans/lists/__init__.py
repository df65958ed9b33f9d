"""Element-wise processing of lists generated at runtime. Each list is an array in one row, so no shuffle is needed."""
