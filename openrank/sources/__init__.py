"""Landing-file readers, stored tables and report files."""
