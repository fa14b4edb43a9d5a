"""Result tables maintained incrementally by streaming jobs."""
