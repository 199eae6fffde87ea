SELECT client, total_hours::DOUBLE AS total_hours, average FROM summary
