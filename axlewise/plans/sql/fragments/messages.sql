(SELECT topic, partition_no, offset_no, arrived_at, doc, doc IS NULL AS malformed,
   doc ->> '$.vehicle_id' AS vehicle_id,
   if(regexp_full_match((doc ->> '$.timestamp'), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
      TRY_CAST((doc ->> '$.timestamp') || 'Z' AS TIMESTAMPTZ), NULL) AS timestamp,
   doc ->> '$.latitude' AS latitude,
   doc ->> '$.longitude' AS longitude,
   if(json_type(doc, '$.speed') IN ${number}, TRY_CAST(doc ->> '$.speed' AS FLOAT), NULL) AS speed,
   if(json_type(doc, '$.fuel_level') IN ${number}, TRY_CAST(doc ->> '$.fuel_level' AS FLOAT), NULL) AS fuel_level,
   if(json_type(doc, '$.engine_temperature') IN ${number},
     TRY_CAST(doc ->> '$.engine_temperature' AS FLOAT), NULL) AS engine_temperature,
   if(json_type(doc, '$.odometer') IN ${whole_number}, TRY_CAST(doc ->> '$.odometer' AS INT), NULL) AS odometer,
   doc ->> '$.engine_status' AS engine_status,
   if(json_type(doc, '$.battery_voltage') IN ${number},
     TRY_CAST(doc ->> '$.battery_voltage' AS FLOAT), NULL) AS battery_voltage,
   if(json_type(doc, '$.front_left') IN ${whole_number}, TRY_CAST(doc ->> '$.front_left' AS INT), NULL) AS front_left,
   if(json_type(doc, '$.front_right') IN ${whole_number},
     TRY_CAST(doc ->> '$.front_right' AS INT), NULL) AS front_right,
   if(json_type(doc, '$.rear_left') IN ${whole_number}, TRY_CAST(doc ->> '$.rear_left' AS INT), NULL) AS rear_left,
   if(json_type(doc, '$.rear_right') IN ${whole_number}, TRY_CAST(doc ->> '$.rear_right' AS INT), NULL) AS rear_right,
   doc ->> '$.owner_name' AS owner_name,
   doc ->> '$.driving_license_number' AS driving_license_number
 FROM (
   SELECT *, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS doc
   FROM (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS parsed FROM topic_messages)))
