"""A hand-sized case: fourteen invented contact rows over three feeds.

Every person and company here is made up for the test; each person exercises
one behaviour of the pipeline (see the comments on the expected rows).
"""

from __future__ import annotations

import csv
import io

RAPID_CSV = '''name,email_address,phone_number,title,company_name,company_domain,created_at,updated_at,ip_address,intent_signals,do_not_call
Ann Lee,ann@example.com,555-0101,Analyst,Orbit,orbit.example,2022-01-10,2022-03-01,192.0.2.1,[],FALSE
Ann Lee,ann@example.com,555-0101,Manager,Orbit,orbit.example,2022-02-01,2023-04-01,192.0.2.1,"[""pricing""]",TRUE
,bo@example.com,-5550102,Engineer,Orbit,orbit.example,2022-05-01,2023-01-01,192.0.2.2,,true
Cy Park,cy@example.com,555-0103,Buyer,Nimbus,nimbus.example,2022-06-01,2023-02-01,,,TRUE
Di Roy,di@example.com,555-0104,Designer,Nimbus,nimbus.example,2022-07-01,2023-03-01,192.0.2.4,,
Di Roy,di@example.com,555-0105,Designer,Nimbus,nimbus.example,2022-08-01,2023-03-01,192.0.2.4,,
'''

CRM_CSV = '''name,email_address,phone_number,title,company_name,company_domain,created_at,updated_at,favorite_color
Ann Lee,ann@example.com,555-0101,Lead,Orbit Inc,orbit.example,2021-12-01,2023-05-01,green
Bo Kim,bo@example.com,555-0102,,Orbit,www.orbit.example,2022-04-01,2022-09-01,blue
Ed Fox,ed.old@example.com,555-0106,Clerk,Quartz,quartz.example,2020-01-01,2022-12-15,red
Ed Fox,ed.new@example.com,555-0106,Director,Quartz,quartz.example,2021-06-01,2023-01-20,
Flo Ng,,555-0107,Nurse,Orbit,orbit.example,2022-10-01,2022-11-01,
'''

ACME_CSV = '''name,email_address,phone_number,title,company_name,company_domain,created_at,updated_at,country,company_industry,company_employees,company_revenue
Ann Lee,ann@example.com,,VP,Orbit,orbit.example,2022-03-01,2023-02-01,US,Software,100,5000
Gus Oh,gus@example.com,555-0108,Chef,Orbit,orbit.example,2022-01-01,2022-02-01,CA,Retail,7,70
Hal Yu,hal@example.com,555-0109,Pilot,Nimbus,nimbus.example,2022-01-02,2022-02-02,NA,Air,30,
'''

EXPECTED_COMPAT = '''contact_id,name,email_address,phone_number,country,favorite_color,title,company_name,company_domain,company_revenue,company_employees,company_industry,intent_signals,do_not_call,created_at,updated_at
0,Ann Lee,ann@example.com,555-0101,US,green,VP,Orbit,orbit.example,5000,100,Software,"[""pricing""]",true,2021-12-01,2023-05-01
1,Di Roy,di@example.com,555-0104,N/A,N/A,Designer,Nimbus,nimbus.example,-1,-1,N/A,"""[]""",false,2022-07-01,2023-03-01
2,Di Roy,di@example.com,555-0105,N/A,N/A,Designer,Nimbus,nimbus.example,-1,-1,N/A,"""[]""",false,2022-07-01,2023-03-01
3,Ed Fox,ed.old@example.com,555-0106,N/A,red,Clerk,Quartz,quartz.example,-1,-1,N/A,"""[]""",false,2020-01-01,2022-12-15
4,Flo Ng,N/A,555-0107,US,N/A,Nurse,Orbit,orbit.example,5000,100,Software,"""[]""",false,2022-10-01,2022-11-01
5,Gus Oh,gus@example.com,555-0108,US,N/A,Chef,Orbit,orbit.example,5000,100,Software,"""[]""",false,2022-01-01,2022-02-01
6,Hal Yu,hal@example.com,555-0109,N/A,N/A,Pilot,Nimbus,nimbus.example,-1,30,Air,"""[]""",false,2022-01-02,2022-02-02
7,N/A,bo@example.com,N/A,US,blue,Engineer,Orbit,orbit.example,5000,100,Software,"""[]""",false,2022-04-01,2023-01-01
'''

EXPECTED_CORRECTED = '''contact_id,name,email_address,phone_number,country,favorite_color,title,company_name,company_domain,company_revenue,company_employees,company_industry,intent_signals,do_not_call,created_at,updated_at
0,Ann Lee,ann@example.com,555-0101,US,green,VP,Orbit,orbit.example,5000,100,Software,"[""pricing""]",true,2021-12-01,2023-05-01
1,Bo Kim,bo@example.com,555-0102,US,blue,Engineer,Orbit,orbit.example,5000,100,Software,"""[]""",true,2022-04-01,2023-01-01
2,Cy Park,cy@example.com,555-0103,N/A,N/A,Buyer,Nimbus,nimbus.example,-1,-1,N/A,"""[]""",true,2022-06-01,2023-02-01
3,Di Roy,di@example.com,555-0104,N/A,N/A,Designer,Nimbus,nimbus.example,-1,-1,N/A,"""[]""",false,2022-07-01,2023-03-01
4,Di Roy,di@example.com,555-0105,N/A,N/A,Designer,Nimbus,nimbus.example,-1,-1,N/A,"""[]""",false,2022-07-01,2023-03-01
5,Ed Fox,ed.new@example.com,555-0106,N/A,N/A,Director,Quartz,quartz.example,-1,-1,N/A,"""[]""",false,2020-01-01,2023-01-20
6,Flo Ng,N/A,555-0107,US,N/A,Nurse,Orbit,orbit.example,5000,100,Software,"""[]""",false,2022-10-01,2022-11-01
7,Gus Oh,gus@example.com,555-0108,CA,N/A,Chef,Orbit,orbit.example,70,7,Retail,"""[]""",false,2022-01-01,2022-02-01
8,Hal Yu,hal@example.com,555-0109,N/A,N/A,Pilot,Nimbus,nimbus.example,-1,30,Air,"""[]""",false,2022-01-02,2022-02-02
'''


def rows(text: str) -> list[dict]:
    """CSV text as dicts; an empty field is null."""
    return [{k: (v if v != "" else None) for k, v in r.items()} for r in csv.DictReader(io.StringIO(text))]


def frame(spark, text: str, feed: str):
    """A landing frame for ``feed``: every declared column as text, plus source_file."""
    from unicontact.schemas import landing_schema
    import datetime

    data = []
    for r in rows(text):
        r = dict(r, source_file=f"landing/{feed}/hand.csv")
        if feed == "rapid":
            r["received_at"] = datetime.datetime(2024, 1, 1)
        data.append(r)
    schema = landing_schema(feed)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in data], schema)
