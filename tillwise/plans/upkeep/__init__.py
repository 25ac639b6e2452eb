"""Sales and price table maintenance. An interrupted job leaves the previous table readable."""
