"""The standard report pack: 4 KPIs, 12 breakdowns and 3 ranking or running-total reports."""
