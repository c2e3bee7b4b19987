-- Province and city read out of each saved geocoder response.
SELECT latitude, longitude, province, city FROM geocoded
