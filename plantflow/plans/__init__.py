"""The models: pure DataFrame -> DataFrame functions, with no I/O."""
