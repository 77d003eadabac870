"""Raw table schemas and reading, and publishing of the mart."""
