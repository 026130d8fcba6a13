"""End-to-end jobs, parameterized by their input and output locations."""
