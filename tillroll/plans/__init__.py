"""Named reports and end-to-end jobs over a folder of the shop's tables."""
