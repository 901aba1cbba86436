"""Declared schemas of the text inputs (no schema inference)."""

PLACES = ("place_id string, woeid string, latitude double, longitude double, "
          "place_name string, place_type_id int, place_url string")
PHOTOS = ("photo_id string, owner string, tags string, date_taken string, "
          "place_id string, accuracy int")
EXPERIMENTS = ("sample string, date string, experiment string, day int, subject string, "
               "kind string, instrument string, researchers string")
MEASUREMENTS = ("sample string, fsc_a int, ssc_a int, cd48 double, ly6g double, cd117 double, "
                "sca1 double, cd11b double, cd150 double, cd11c double, b220 double, ly6c double, "
                "cd3 double, cd19 double, cd45 double, cd8a double, nk11 double, acq_time double")
PATIENTS = ("id string, age int, gender string, postcode string, diseases string, "
            "drug_response string")
EXPRESSION = "patientid string, geneid int, expression_value float"
