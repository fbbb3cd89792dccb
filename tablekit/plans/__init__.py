"""Reports over the movie, retail, menu, wind, staff, contact and text tables."""
