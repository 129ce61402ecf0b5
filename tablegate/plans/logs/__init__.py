"""Log streams and job logs."""
