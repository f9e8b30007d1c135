"""End-to-end batch jobs that turn landed files and downloads into stored spread bars."""
