"""Statistical models of prices and bookings."""
