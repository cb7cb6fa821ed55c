${vehicle_report}
