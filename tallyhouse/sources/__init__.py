"""Reading inputs and writing results. This package never overwrites or deletes files."""
