"""Named jobs over the retail, clinical-study and API-campaign tables."""
