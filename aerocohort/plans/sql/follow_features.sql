SELECT * FROM satellite_features
