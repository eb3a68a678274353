"""Transit timetable analytics: stop traffic, wait times and reachability."""
