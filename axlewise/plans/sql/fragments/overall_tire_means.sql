avg(front_left) AS avg_front_left_all, avg(front_right) AS avg_front_right_all,
avg(rear_left) AS avg_rear_left_all, avg(rear_right) AS avg_rear_right_all
