avg(front_left) AS avg_front_left, avg(front_right) AS avg_front_right,
avg(rear_left) AS avg_rear_left, avg(rear_right) AS avg_rear_right
