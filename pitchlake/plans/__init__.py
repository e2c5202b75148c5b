"""Jobs that plan downloads and populate the bronze, silver and gold tables."""
