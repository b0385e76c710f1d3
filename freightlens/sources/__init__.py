"""Reading and writing booking tables, landing files and serving stores."""
