SELECT carpark_no, latitude, longitude FROM $first_listings
