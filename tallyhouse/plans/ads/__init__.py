"""Ad analytics: search trends joined with ads, geo targets and web traffic by country."""
