"""Data quality checks for rejected rows, bad values that pass validation, and feed health."""
