"""Entity resolution: match IDs and spelling variants that refer to the same home, company, person or location."""
